"""SHA-256 digests of the canonical form of full licence texts, with and without appendix, heading and former addresses."""

from __future__ import annotations

TEXT_DIGESTS = {
    "Apache-2.0": (
        "44530569a98c35384cbb853c14b7c7dbe0b7f514bef5378cdbaa58900cb56b53",
        "a1c6f5e28773971e773127bf4f3967994cb582165a35b477a9156d3f9cd9f19a",
        "d5ce8476027f2ff2e9e0dab9cc3c7611b17e114a87d63e330ffc2efa0045826e",
        "fbea4901b8a0955220c3391ff2294f2e1aac1488914d3d7f09d07eb56bea06e1",
    ),
    "Artistic-1.0": (
        "65b94910ad041516b01b0fdfc61cf1dbe573ed51f15f0aa435c5049b167f06b0",
    ),
    "BSD-2-Clause": (
        "0926ff630ea2740ca15b9141a7a1dbb84908acb14aa2949abf20dbfe6d19cc4a",
        "0a510f871582ac3f950977f7650aea457df612dfa27cdd1b02caef986b7a0aef",
        "2b13882442565afc2cf4038aaea6bbe255db9a4d91e2e67420dd55bd7bec01e0",
        "31eed620af5e059a391666c98d6569dc5e33d21bb459aad183b2a96146e16635",
        "5af0779ac3a8aaa74ca4355754c291b03aad5d9d2bd0d4d473124dc67c203804",
        "6dfbe6bdf2f159d09f7fdc5badfbfbec3f7c2c2b6660eb083690bf82df44071b",
        "7380ff76d8a7025403a8f8fc8fa095405a18c8d5942772638e19764ed75cbd15",
        "7d77d3e4d10a15b15c791e68a0e602ca44d80eec3a6ab2cfb6634214f09faa95",
        "8475b39213263594ad20192664616e3aa57c500466ccb44c648848dc4f9cbbe1",
        "994e702daecce0d0b6dfeccb281a51e389e4bedf0231d904f9d7c35af5cf9fb6",
        "a3b04e9bce5459f4741bd78efdf07c4bca38007aacf9b1d7f68b0e4feb2c4c43",
        "a48535175f8e7753fa60057fc7beab659f615a02ff83e3ad21709fb61f73caa5",
        "bc70963f1a7828e88d0dfdc6c04a4748c83207fd1d4a76d462a7f863d7308886",
        "cbe8198d27fcf5aa04e27ff50d50c0974545a06a557ab82b46c20632cea225e9",
        "df88d8960b56d0a80d98639fd8b81ae213ef22db2098aba1daebd82e83335e05",
        "e7524af420baf2cd374489cb1488ef80b068e485fcdb646d957136fa90239aa0",
        "fcf3f28534056c4e42dd115698f503b4fc4bd445724cd79fd9d6d28967334165",
        "fda17ba1126fc363eaf6d72d00b12c6c43036031c9718519a3cf3d24cbe39d27",
    ),
    "BSD-3-Clause": (
        "0b394c813ca55a772af952a69efa16c703cf06b773b8619f4c7694a830caec82",
        "2ac5b71c5ccf6c2bd641f4137558ff8bce32750e5e4951a71b88eed0c810ac4e",
        "43438ed6fcca1a416fa498da945ab0025d44b1e68afd2be8fe2acfa11e648cd9",
        "465435152ff84e2262395ba7dc2cd68ee60a22d8b0fd32cc4918097ff8bc47e3",
        "4718999a518fdb6fdbc55dbcbc06955bb0dfdd0ac04ce3787e7e60d4eb8a231c",
        "48d3fbb4733ad152920a9e90bbb3e4d2499a1d2b4a05f459b06bfb393d97a75f",
        "4b86d18c74419a91008be78edb9ed0ced9152086c8b2df5967a07f0f17734f43",
        "516c1809608be9a65b4181693b09f15d221e1f21f063773c088f7272744b03a0",
        "53663b37564fa7f035e60d77e5edf7e3ed056604d87106bdcc396c777cbae19b",
        "5f1009ecf6c003121974e8550d9ae4e59fab49374e8309971b439efda31d688d",
        "6b896557780a447729fabdab36cadd220adad91e5eecf386fb88767dd3769a3e",
        "745c7d7189d20fc2e6bdbd9ee143f7b0b9d5a8d477b8f23c59262a26c118347d",
        "74f699ee315f374769816368a0f5504d9924fed9d2be5a178ea21f7368e07feb",
        "793ff35dfb8ca3b54cf35a449c4b39d4ec29ba45e0ce0ef4f53a2b41818533bd",
        "90279da6449f1a815287fe9eadd721a84cd889f52d75fd5f38de0256f2f07593",
        "9438877d8e064706982c192f4a7c1ce50ce89124dfcf711bae5cc27b436a791a",
        "961e9f0c139a57d092ed9eefc560c3e9d28a6802139df0be0a77821d2ebe553b",
        "98c09ffd03aa7c95f7ef2545c4b450e9aa631a08d0164c4deebc9cd3310e380e",
        "cff308dd1352f6c4c9e0c07d11ae875af4e56e2ad81fafeda3d62e3a00b1339d",
        "d407a896ee338e6b612b9c638dd0e40e6ac92d93ec9af4b547ffdba66d4c4cc6",
        "e3c7bd9e3bec2477240ea914988708aa6ed7163fed4823ba5c0f2ac13916c067",
        "e8b5b17414fee8a3b551f80ffdc0f858d53b737b253db370a88275e18e40adce",
        "ed526e5458e77d25fbee2494b6d2081272b2797c802f689454d26d9e20f40bcb",
        "eff11590d6674ef17843fbbeb3b1818ee2d7b26a33408d62d7e9746a759e4265",
        "f53342ecf5c701e7b06f1c68d960232b88d652d62c3cddb982f2a5713c306070",
    ),
    "CC0-1.0": (
        "8e5469b0f570d91e223e9c75c2a0cc2f1ea5bdf5216e78f3c6fb225f74a42d14",
    ),
    "GFDL-1.2": (
        "00b882e525dc049b3bd1c9b07b0866e91a34f9ebd503948e0e5503ac24898fb5",
        "3ef8d308a71a222a1928a9288374bebb680ff08de1d03782a28e79fa5b340af2",
        "456d8456672beb3d020a1f69ae80a3ca04c48156da66175342865bf323555bd6",
        "7fe2f08a5c2eba183205d88d0abbd8ee40c4662732ddbb1233ebf9fd6f049f22",
        "92ed6228494eb8281035c45ed63dab2c520f8444fb4b3a74932bbf632aebf88c",
        "c219afd232e17e2bb4f029bd4580f3b61b6726d493b6114aaa1871c16437445a",
        "d5418dee96a6ebf7fd43ec3b60f3f2633e8df953f0283fb1568f653256cc9680",
        "f1292698f7dda199ecffff0f1cbefd96b9d0a256bfc4068c57888131cf25aece",
    ),
    "GFDL-1.3": (
        "1bb8166425dcb65a8e677dd37c2579f6ea333d803359375751629ff604f3fe80",
        "591b8bfcda3d776cf271541c53daa3dcb6873f94bd48ab21161d49f313b031a4",
    ),
    "GPL-1.0": (
        "10432111b8d3d37d7de54c5df4d285fd692e6eeaa9196224dba390cc24d6789b",
        "1a635a2f46e7ec0790af50940ebfe49d4d5f5f8cb9007f51ddd4e83db809f5a3",
        "1ffa28b560149c3d8f5f2b883b62395c951f4e1445a9bacf53fe27c357c265a4",
        "2543f1628a6ec80baca99131a645bd2abb87a91551e7f2b9122f13583bc3715f",
        "3e503ed717862638cf1e4cb6c48cef34d86b5469bd3a4988ab49a14e4b444982",
        "4a63c83ecb68c9b847152a469316dd1d48b2984238f0a441a74a31ec92dfac33",
        "4d8661076b271388204b513334f465af9649e35bb9dfc968f5fc2af75fff36a6",
        "6c6357f35074f2749449db1c3ef8e31343fa0fdf8cdfff6e89d81006e066596e",
        "90048ad78461b5aac2c806bc1d6f2754f178000e840d6e2b0d8db7a6010bd0e5",
        "b55b4f3492846a3adbd57984ce630989a606abd25eb57991e361845b880c63e3",
        "dfc3589bf0b2ca127767942077f9ff07bc8ccde4989bea7d6f740f87cf273caf",
        "e9bb2a170232778dc587a621c19d058039d599656b795da4b496566a6ab88804",
    ),
    "GPL-2.0": (
        "13de37425d893a0e2931f2f96bb058c399a001d9fa937489b8e9af4bd184c27a",
        "2b5dbc9472da3bc5519b8ecb2f9a8d542a84232dee69b88695bfa44b1f32a911",
        "2d06d5e9a9139fbe09df190b2fa415191469d187f6250fbd40f26d6c67b93af3",
        "3606e919f92e4862a5628788f284c07f5a0ca41b819f88414d7e825dca4facc4",
        "3c00da53af68fee1393b4e7b88919a87b47855204e803b0c1393ea37c1f90fe3",
        "3d396efd02b9feb64068be20525692a89ff707a7922b97539eb27becda3fb0ac",
        "40242caf323e7a7c8c871af3811e087caca83f0aaac2df1f291cc20dbf65e82e",
        "426ed448d2743570a7c82b18874acbd5522a4062f238a0718b59cce300a300c4",
        "4ea0646ae2a7398b9958062fbff2d6efe812c37a7eb9b91e16d26481278ffcdf",
        "4ec17afb16283d603096bd99c20cd4b15b7dc721a396fc29c3897497a59e7ffe",
        "52f76b21e1de3609801c527535d514957413a57f772f0395b3b837c400cf6f8d",
        "58effc91daefddc3c0990fc13137bdd2f80bd5a21248c33882ce309741910a2f",
        "ae20516487380689d2dc6b30830f7fa4617a2fe8223f09d515179d6ca875ed28",
        "b13e35554c85ea4c76d72876ebfca93a0cb04d319b75649a490a9f52df69fbfc",
        "b3896d51982cda4ad3ddb728aa809122df59763ce8e48d8bad967b628b833cb4",
        "e6da5b50589df55fc0b450887ed02d9dd7e85695a7988e2446ce5471154ba8e2",
    ),
    "GPL-3.0": (
        "62cd7e15da6a80d31462cd81867825e568c0fea9770f1a3657856b034568c9ce",
        "67fcc5bb9a762ecb0ed0e606251ac5b9807f461d14f61bbf99316b51c45c964b",
        "6a01450a3d1fe0120eac5d7af4a17af46f4c96ff81f000f0a009934b8bea9756",
        "bddda2bac3d1547a620fc7899fd4918bc052e23caa286e4430dd5834b9d2b484",
    ),
    "LGPL-2.0": (
        "0bdb285c49364e3008fe53c7856581f299c8e469b79d0aff5150fa47e434b54c",
        "2b1386ba62da2ec7b6dddcf8bfef5336e0cff0df86bb2f0b7299466d35bdb4d9",
        "2ec8ca21924f4af1143d0579df5536749e408ee1b6c9464e05b819b2f761aca2",
        "38680d4e68b444de4987f18306da7f97760f054217e1d281e437390dd8fb55cd",
        "5c1d619e8eb92ae984140df240f6562e8873f866c7dd9f53c0360dd496475959",
        "8054b8206f2ac484936dfbcd016fdf28958a473df0aade1ff45f002b6731300d",
        "84b702331f68cc7e0d91b4062a8eb3c41182543b4333ad62cfcd3d66a7bd4400",
        "852a734c91ced0f4537cf648d31a3fadfac78225f99ab9c9763774045c0aa7fc",
        "b2a9c4457311bcd3b7d955f59c538bad63df9dbc8b6df8bd0fb1a13bc775d7ae",
        "b8b07af80b785cdd2472895aa5e53ccdfe58eb9a0167b84d07bff2fe2f7f5aad",
        "ef38206953ca0b88b2a39f6a9cab0a179b47a10acec3619f6b6c3859516dd4e8",
        "ef4b86a40fefc9ea21a910b58722594af364942239b91e45014aa400b49d8e41",
    ),
    "LGPL-2.1": (
        "156faf444bab3468d2d25b31ae1423531e76f3b611f0d8be4eddb0c3e85226fa",
        "207c579ad25ba2b0b6f0189c32776b499a968bbcd4ff8fc99dc9af5df3686e24",
        "342924a41b1a7eac8434d190a1531fd69cbc98848edd2c25d2e082a413ce50b8",
        "38fd334a43235dc3cc9b4054ff7eda2187759f1748f276e846fe99c0d3225c0f",
        "423dbee07a8e73c4cbc7e0c4958ec4c9b0700f7c6e267ba212a3fd563abb46ae",
        "58ada8ccc0daa05ccf5a92c91f820e85221e1448c9a833813fbf5bca806fe6c4",
        "5ca48df1e86506ade858bdef3bb844a6381d501ccf0ccb6201326528e483d6b7",
        "61a00f24c22494f0c464671f0e0fb7210cc7c3200ca270c1ba072197a8a118d7",
        "68a0fd943c38b14d3fca671facd8bb184be0e45a88cd715947d38022dd10ab2b",
        "6d882c4f877f488c998a24424c4a5a6d1be87b937977b6a7f1208cea758fb0a9",
        "6e35da7c0c838e4f5850c75757bd33a68b0d97a28a28e4420575f149aa048b42",
        "a86973261fe1a7d5a678be425040431ee0c049d5b2d172db568dbcb583f85213",
        "abdb2f93c8ab4886714af9c9490250cea82d73814518b8ee1168765c932a854b",
        "b7a52cd9132c92ca48638d1d74d90af23b86e1e4c68a7b25c80f3b78a320a1b9",
        "ce4ffbd81e94083518c6b1d1b4524376c20dd844eef013ae68adaae2160c2f40",
        "dbe659a4a4e719a93edc6c13e88f36cfdd513f61260c6a4ffaba813863d7c622",
    ),
    "LGPL-3.0": (
        "9111884d93a72b30a3d024876dab3d755949ac2cfab230268a4169a93b86560c",
    ),
    "MPL-1.1": (
        "3fccb83ec7f3cebabcb5d84e2d862a43a2668f74c6d5ea466038d0efa7047b59",
        "bb6373c30706eeaf8eaccee14e834e4ea2b1ec6f993a68f4f23beaf3380559a5",
    ),
    "MPL-2.0": (
        "1ac79ed2c8e3a09d52539504524a59211156f313afddca22c84ffb849cf42126",
        "c8a8255d17d0bea1f8014282f8c29d06593c2b098199789862ead7c06c5b1f5e",
    ),
}
